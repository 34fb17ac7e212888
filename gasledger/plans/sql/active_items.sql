-- uses: pulled_categories
SELECT * FROM gas_catalogue WHERE relevant AND category IN (FROM pulled_categories)
