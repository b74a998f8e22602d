-- Every numeric profile column of every user, nulls included.
SELECT *
FROM (SELECT user_id, COLUMNS(* EXCLUDE (user_id, name, member_since, elite, friends))::DOUBLE FROM reviewers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (user_id))))
