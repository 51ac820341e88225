-- The columns are those of the standard catalog.
-- uses: first_readings
SELECT log_id, ts,
    max(signal_value) FILTER (signal_name = 'Pack-Voltage') AS pack_voltage,
    max(signal_value) FILTER (signal_name = 'Pack Current') AS pack_current,
    max(choice_label) FILTER (signal_name = 'State') AS state,
    max(signal_value) FILTER (signal_name = 'Contactor.Closed') AS contactor_closed,
    max(signal_value) FILTER (signal_name = 'IsoPos') AS isopos,
    max(signal_value) FILTER (signal_name = 'IsoNeg') AS isoneg,
    max(signal_value) FILTER (signal_name = 'Temp (C)') AS temp__c_,
    max(signal_value) FILTER (signal_name = 'Flags') AS flags,
    max(signal_value) FILTER (signal_name = 'Leak') AS leak,
    max(signal_value) FILTER (signal_name = 'Fan RPM') AS fan_rpm,
    max(signal_value) FILTER (signal_name = 'Coolant°C') AS coolant_c,
    max(choice_label) FILTER (signal_name = 'Pump Mode') AS pump_mode,
    max(signal_value) FILTER (signal_name = 'Module') AS module,
    max(signal_value) FILTER (signal_name = 'Module1 Amps') AS module1_amps,
    max(signal_value) FILTER (signal_name = 'Module2 Amps') AS module2_amps,
    max(signal_value) FILTER (signal_name = 'Module3 Amps') AS module3_amps,
    max(signal_value) FILTER (signal_name = 'Ripple') AS ripple,
    max(signal_value) FILTER (signal_name = 'Humidity %') AS humidity__,
    max(signal_value) FILTER (signal_name = 'Grid Hz') AS grid_hz,
    max(signal_value) FILTER (signal_name = 'Phase Skew') AS phase_skew,
    max(signal_value) FILTER (signal_name = 'Energy Wh') AS energy_wh,
    max(signal_value) FILTER (signal_name = 'Door Open') AS door_open
FROM first_readings
GROUP BY ALL
