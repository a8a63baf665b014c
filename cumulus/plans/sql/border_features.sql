SELECT properties.ADMIN AS id, properties.ADMIN AS country, properties.ISO_A3 AS iso_a3,
       geometry ->> '$.type' AS geometry_type, geometry
FROM borders
