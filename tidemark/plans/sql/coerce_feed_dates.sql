-- Each distinct date text of both feeds as a zone-less timestamp.
WITH {dates}
SELECT raw, ts AS value FROM dn
