-- Every age-range label.
SELECT age_range FROM age_ranges
