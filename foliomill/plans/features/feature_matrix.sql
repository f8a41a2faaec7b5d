-- The three feature families and the labels, side by side.
-- uses: portfolio_features, behavioral_features, risk_features, current_states
SELECT * EXCLUDE (received_at)
FROM portfolio_features
JOIN behavioral_features USING (user_id, month)
LEFT JOIN risk_features USING (user_id, month)
LEFT JOIN current_states USING (user_id, month)
