-- The copies whose last event up to the start of March 2025 left them present.
SELECT user_name, album_title, release_year, format, edition_year, country, condition
FROM copy_timeline
WHERE changed_at IS NULL OR changed_at <= TIMESTAMP '2025-03-01'
QUALIFY operation <> 'DELETE' AND version = max(version) OVER (
    PARTITION BY user_name, album_title, release_year, format, edition_year, country
)
