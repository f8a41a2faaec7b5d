-- Labelled, unlabelled and surplus user-months.
-- uses: portfolio_features, current_states
SELECT month,
       count(*) FILTER (hhi IS NOT NULL AND archetype IS NOT NULL) AS labelled,
       count(*) FILTER (archetype IS NULL) AS unlabelled,
       count(*) FILTER (hhi IS NULL) AS surplus_labels,
       labelled / nullif(labelled + unlabelled, 0) AS coverage
FROM portfolio_features FULL JOIN current_states USING (user_id, month)
GROUP BY month
