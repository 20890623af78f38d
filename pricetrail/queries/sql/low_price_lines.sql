-- The checked item's lines below its floor.
SELECT * FROM till_lines WHERE item = 'Drovnash Ember Btl' AND price < 80
