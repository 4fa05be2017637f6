SELECT response_id, epoch_us(polled_at) AS publish_time, try_cast(body AS JSON) AS doc
FROM weather_responses WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
