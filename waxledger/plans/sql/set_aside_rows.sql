-- The feed rows that a load skips or refuses.
SELECT feed, outcome, fields
FROM row_outcomes
WHERE outcome <> 'accepted'
