-- The ends of the feed's first five hours in microseconds, and a sixth step without an end.
SELECT step::INT AS step, if(step < 6, epoch_us(TIMESTAMP '2026-05-11' + to_hours(step)), 1::BIGINT << 62) AS cutoff_us
FROM range(1, 7) steps(step)
