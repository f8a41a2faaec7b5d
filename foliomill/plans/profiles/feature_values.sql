-- The feature table with one row per feature, nulls included.
-- uses: feature_matrix
SELECT user_id, month, archetype, feature, value
FROM feature_matrix
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (COLUMNS(* EXCLUDE (user_id, month, archetype, initial_archetype)))
)
