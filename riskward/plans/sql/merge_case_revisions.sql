-- with: latest_revisions
-- Every case's current report.
SELECT case_id, 'kept' AS "action", NULL::BIGINT AS revision_id, * EXCLUDE (case_id)
FROM case_reports ANTI JOIN latest_revisions USING (case_id)
UNION ALL
SELECT case_id, CASE WHEN case_id IN (SELECT case_id FROM case_reports) THEN 'updated' ELSE 'inserted' END,
       * EXCLUDE (case_id, revised_at)
FROM latest_revisions
