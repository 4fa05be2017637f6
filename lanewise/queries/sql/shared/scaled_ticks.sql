SELECT *, epoch_us(simulation_start) + (epoch_us(tick) - epoch_us(real_start)) * speed AS micros,
       CASE WHEN micros < epoch_us(simulation_start) THEN 'before'
            WHEN micros >= epoch_us(simulation_end) THEN 'after' ELSE 'active' END AS phase
FROM replay_ticks
