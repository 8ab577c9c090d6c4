-- Each distinct date text of both feeds, normalised.
WITH {dates}
SELECT raw, norm AS normalised FROM dn
