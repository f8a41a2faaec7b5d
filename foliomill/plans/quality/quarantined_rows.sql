-- The raw rows that break a rule, with all the rules they break.
-- uses: rule_outcomes
SELECT table_name, entity, date, received_at,
       array_to_string(list_sort([e.key FOR e IN map_entries(outcomes) IF e.value]), ',')
           AS broken_rules
FROM rule_outcomes
WHERE list_contains(map_values(outcomes), true)
