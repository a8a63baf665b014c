SELECT DISTINCT country_region, code, continent FROM enriched
