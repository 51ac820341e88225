SELECT unnest(['csv', 'json']) AS file_format, * FROM app_order
