-- Every category name.
SELECT category FROM categories
