SELECT DISTINCT table_name, total_rows FROM @profile_catalog
