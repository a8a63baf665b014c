-- Every panel row with continent, population and code of the dimension row of its name.
SELECT p.*, d.continent, d.population, d.code
FROM panel p LEFT JOIN dimension d ON d.name = p.country_region
