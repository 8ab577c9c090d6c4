-- Kept engagement feed rows as a first load stores them.
WITH {dates}, {statistics_kept}
SELECT * FROM sk
