-- uses: loaded_counties
SELECT * EXCLUDE (edition) FROM loaded_counties WHERE edition = 'first'
