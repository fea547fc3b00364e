-- uses: hourly_orphans
SELECT * EXCLUDE (step) FROM hourly_orphans WHERE step = 6
