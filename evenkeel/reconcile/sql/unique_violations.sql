-- uses: hourly_repeated_values
SELECT * EXCLUDE (step) FROM hourly_repeated_values WHERE step = 6
