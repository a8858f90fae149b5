SELECT item_id, member_rule, response_id, (checked_on - fetched_at::DATE)::INT AS lag_days,
       CASE member_rule WHEN 'dvd' THEN guess_dvd WHEN 'recap' THEN guess_recap
                        ELSE guess_general END AS logged_guess,
       logged_guess = coalesce(guess, '') AS agrees
FROM lookup_cache
LEFT JOIN response_triage
    ON id_kind = CASE member_rule WHEN 'dvd' THEN 'sn' ELSE 'isbn' END
    AND identifier = nullif(isbn, 'none') AND fetched_at::DATE <= checked_on
LEFT JOIN member_verdicts USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY item_id, member_rule ORDER BY fetched_at DESC, response_id DESC) = 1
