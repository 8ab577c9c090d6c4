-- Kept engagement rows whose address is not stored yet.
WITH {dates}, {statistics_kept}
SELECT * FROM sk WHERE email NOT IN (SELECT email FROM mail_store)
