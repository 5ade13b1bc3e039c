SELECT table_name, column_name, data_type, total_rows - null_count AS typed_count FROM @profile_catalog
