-- uses: scaled_ticks
SELECT tick_id, run_name, make_timestamp(micros) AS simulated_time, phase FROM scaled_ticks
