-- Phrases containing 'test', ignoring case.
SELECT id FROM randomtable WHERE contains(lower(description), 'test')
