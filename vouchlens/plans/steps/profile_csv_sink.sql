FROM @profile_catalog
