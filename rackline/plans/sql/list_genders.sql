-- Every gender label.
SELECT gender FROM genders
