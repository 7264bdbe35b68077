WITH spaced AS (
    SELECT *, regexp_replace(job_location, '[[:space:]]*,[[:space:]]*', ', ', 'g') AS evened,
           string_split(trim(evened, ' '), ' ') AS words
    FROM job_postings_fact
)
SELECT job_id, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN words], ' ') AS location_norm,
       if(job_location IS NULL, NULL, trim(split_part(job_location, ',', 2), ' '))
           AS country_or_state,
       length(job_title)::INT AS title_length,
       TRY_CAST(regexp_extract(job_title, '(?i)([0-9]+)\+?[[:space:]]*year', 1) AS INT)
           AS years_required,
       regexp_matches(job_title, '(?i)(^|[^\pL\p{Nd}_])(engineer|architect)($|[^\pL\p{Nd}_])')
           AS engineer_or_architect
FROM spaced
