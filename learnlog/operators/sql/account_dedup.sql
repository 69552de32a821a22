SELECT email, name, surname, records FROM (
    SELECT email, name, surname,
           count(*) OVER (PARTITION BY email) AS records,
           row_number() OVER (PARTITION BY email ORDER BY surname ASC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM learner_accounts
) WHERE rn = 1
