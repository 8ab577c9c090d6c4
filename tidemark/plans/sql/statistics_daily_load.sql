-- The engagement table after one insert-only batch.
WITH {dates}, {statistics_kept}, {statistics_loaded}
SELECT * FROM st
