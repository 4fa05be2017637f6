SELECT ['CONSTRUCTION', 'SPECIAL_EVENT', 'INCIDENT', 'WEATHER_CONDITION', 'ROAD_CONDITION'] AS known_types,
       ['Minor', 'Moderate', 'Major', 'Severe', 'Unknown'] AS known_severities,
       ['Thunderstorm', 'Drizzle', 'Rain', 'Snow', 'Mist', 'Smoke', 'Haze', 'Dust',
        'Fog', 'Sand', 'Ash', 'Squall', 'Tornado', 'Clear', 'Clouds'] AS known_conditions
