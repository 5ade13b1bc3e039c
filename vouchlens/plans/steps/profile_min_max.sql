SELECT table_name, column_name, min_value, max_value FROM @profile_catalog WHERE data_type != 'string'
