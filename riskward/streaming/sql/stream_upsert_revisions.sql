-- with: latest_revisions
-- Every revised case's current report and number of revisions.
SELECT case_id, revision_id, revisions, * EXCLUDE (case_id, revision_id, revisions, revised_at)
FROM latest_revisions
JOIN (SELECT case_id, count(DISTINCT revision_id) AS revisions FROM case_revisions GROUP BY case_id) USING (case_id)
