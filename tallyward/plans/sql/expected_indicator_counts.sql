-- The number of distinct elements that the programs of each country list.
SELECT country_name, count(DISTINCT element_uid) AS expected_indicators FROM ${program_listings} GROUP BY ALL
