-- uses: models, vocabulary
SELECT unnest(range(55))::INT AS position,
       unnest(['type_' || label FOR label IN known_types || ['None']] || ['incident_score', 'speed']
              || ['condition_' || label FOR label IN known_conditions] || ['visibility']
              || ['weekday_' || i FOR i IN range(7)] || ['hour_' || i FOR i IN range(24)]) AS feature,
       unnest(model) AS weight
FROM models, vocabulary WHERE version = 3
