-- The WMO weather codes with their description and category.
SELECT wmo_code::SMALLINT AS wmo_code, description, category
FROM (VALUES
    (0, 'Clear sky', 'Clear'), (1, 'Mainly clear', 'Clear'),
    (2, 'Partly cloudy', 'Cloudy'), (3, 'Overcast', 'Cloudy'),
    (45, 'Fog', 'Fog'), (48, 'Depositing rime fog', 'Fog'),
    (51, 'Light drizzle', 'Drizzle'), (53, 'Moderate drizzle', 'Drizzle'),
    (55, 'Dense drizzle', 'Drizzle'), (56, 'Light freezing drizzle', 'Drizzle'),
    (57, 'Dense freezing drizzle', 'Drizzle'),
    (61, 'Slight rain', 'Rain'), (63, 'Moderate rain', 'Rain'), (65, 'Heavy rain', 'Rain'),
    (66, 'Light freezing rain', 'Rain'), (67, 'Heavy freezing rain', 'Rain'),
    (71, 'Slight snowfall', 'Snow'), (73, 'Moderate snowfall', 'Snow'),
    (75, 'Heavy snowfall', 'Snow'), (77, 'Snow grains', 'Snow'),
    (80, 'Slight rain showers', 'Rain'), (81, 'Moderate rain showers', 'Rain'),
    (82, 'Violent rain showers', 'Rain'),
    (85, 'Slight snow showers', 'Snow'), (86, 'Heavy snow showers', 'Snow'),
    (95, 'Thunderstorm', 'Thunderstorm'), (96, 'Thunderstorm with slight hail', 'Thunderstorm'),
    (99, 'Thunderstorm with heavy hail', 'Thunderstorm')
) AS codes(wmo_code, description, category)
