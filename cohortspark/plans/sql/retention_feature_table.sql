-- The feature rows under a row number instead of the person's identifiers.
-- uses: numbered_features
SELECT * EXCLUDE (id, pidm) FROM numbered_features
