SELECT * REPLACE (
    nullif(source, '') AS source, nullif(source_name, '') AS source_name, nullif(country, '') AS country,
    nullif(topic, '') AS topic, nullif(title, '') AS title, nullif(description, '') AS description,
    nullif(url, '') AS url, nullif(published_at, '') AS published_at, nullif(domain, '') AS domain,
    nullif(language, '') AS language
)
FROM regional_articles
