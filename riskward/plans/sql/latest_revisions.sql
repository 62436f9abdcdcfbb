-- Each revised case's latest revision.
SELECT * FROM case_revisions
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY revised_at DESC, revision_id DESC) = 1
