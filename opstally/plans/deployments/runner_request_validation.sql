WITH checked AS (
    SELECT request_id,
           list_where(['git_org', 'git_token', 'project_name', 'vpc_id', 'subnet_ids',
                       'security_group_id', 'git_domain', 'service_role'],
                      [coalesce(size, 0) = 0 FOR size IN [
                          len(runner.git_org), len(runner.git_token), len(runner.project_name),
                          len(runner.vpc_id), len(runner.subnet_ids), len(runner.security_group_id),
                          len(runner.git_domain), len(runner.service_role)]]) AS missing
    FROM job_requests WHERE kind = 'runner'
)
SELECT request_id, if(len(missing) = 0, 200, 400) AS status, len(missing)::INT AS missing_count,
       if(len(missing) = 0, NULL,
          'Missing required parameters: ' || array_to_string(missing, ', ')) AS message
FROM checked
