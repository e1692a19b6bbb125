-- Where and when each edition was pressed.
SELECT album_title AS title, country AS pressed_in, edition_year AS pressed_year
FROM catalog_editions
