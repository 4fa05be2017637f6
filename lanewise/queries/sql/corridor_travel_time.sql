-- uses: corridor_times
SELECT corridor_id, timestamp, minutes, n_imputed, minutes / free_minutes AS time_index FROM corridor_times
