-- Every label of the four filter lists.
SELECT 'category' AS filter, category AS value FROM categories
UNION ALL SELECT 'age_range', age_range FROM age_ranges
UNION ALL SELECT 'brand', brand FROM brands
UNION ALL SELECT 'gender', gender FROM genders
