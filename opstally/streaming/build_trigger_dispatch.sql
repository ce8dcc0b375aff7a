WITH filters AS (
    SELECT rule_id, rule_set AS target, event_filter AS wanted
    FROM config_rules WHERE kind = 'event_filter'
)
SELECT event_id, target, min(rule_id) AS rule_id, ts, repository, git_ref
FROM repo_events
JOIN filters
  ON (wanted.event_name IS NULL OR wanted.event_name = event_name)
 AND (wanted.environment IS NULL OR wanted.environment = environment)
 AND (wanted.ref_pattern IS NULL OR try(regexp_matches(git_ref, wanted.ref_pattern)))
 AND (wanted.base_ref_pattern IS NULL OR try(regexp_matches(base_ref, wanted.base_ref_pattern)))
GROUP BY event_id, target, ts, repository, git_ref
