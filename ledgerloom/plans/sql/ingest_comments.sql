-- Every comment version, unchanged.
SELECT * FROM entry_comments
