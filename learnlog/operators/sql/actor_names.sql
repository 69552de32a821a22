WITH actors AS (
    SELECT DISTINCT actorguid AS actor_id,
           CASE WHEN ends_with(actorguid, '@partner') THEN left(actorguid, length(actorguid) - 8)
                WHEN ends_with(actorguid, '@demo') THEN left(actorguid, length(actorguid) - 5)
                WHEN ends_with(actorguid, '@lsf') THEN left(actorguid, length(actorguid) - 4)
           END AS email
    FROM answer_log
), names AS (
    SELECT email, name, surname FROM (
        SELECT *, row_number() OVER (PARTITION BY email ORDER BY surname ASC NULLS LAST, name ASC NULLS LAST) AS rn
        FROM learner_accounts
    ) WHERE rn = 1
)
SELECT a.actor_id, a.email, n.name AS first_name, n.surname AS last_name
FROM actors a LEFT JOIN names n ON a.email = n.email
