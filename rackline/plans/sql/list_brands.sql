-- Every brand name.
SELECT brand FROM brands
