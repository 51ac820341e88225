SELECT inspection_id, inspected_at,
    nullif(site_kind, '') AS site_kind, nullif(firmware, '') AS firmware,
    is_outdoor, ambient_c, humidity_pct, service_hours, plug_cycles,
    nullif(remark, '') AS remark, faulty, nullif(fault_kind, '') AS fault_kind, life_days
FROM inspections
