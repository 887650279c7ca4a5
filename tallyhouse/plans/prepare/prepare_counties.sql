-- uses: listed_counties
SELECT * EXCLUDE (edition) FROM listed_counties WHERE edition = 'first'
