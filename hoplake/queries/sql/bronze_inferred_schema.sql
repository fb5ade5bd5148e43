WITH
-- include: field_kinds
SELECT * FROM field_kinds
