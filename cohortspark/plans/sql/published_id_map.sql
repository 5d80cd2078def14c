-- From each published row number back to the student.
-- uses: numbered_features
SELECT
    new_id, census_year, pidm, id,
    (row_number() OVER (PARTITION BY pidm, census_year ORDER BY new_id))::INT AS version_no,
    count(*) OVER (PARTITION BY pidm, census_year) AS n_versions
FROM numbered_features
