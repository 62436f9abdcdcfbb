-- The standard state and death label of every case with an outcome.
SELECT case_id,
       CASE WHEN outcome IN ('dead', 'Dead', 'death', 'Death', 'died', 'Died') THEN 'Deceased'
            WHEN outcome IN ('discharge', 'discharged', 'Discharged from hospital') THEN 'Discharged'
            WHEN outcome IN ('critical condition', 'Critical condition',
                             'critical condition, intubated as of 14.02.2020', 'Migrated', 'Migrated_Other',
                             'severe', 'severe illness',
                             'Symptoms only improved with cough. Currently hospitalized for follow-up.',
                             'treated in an intensive care unit (14.02.2020)', 'Under treatment', 'unstable')
                THEN 'Receiving Treatment'
            WHEN outcome IN ('recovered', 'recovering at home 03.03.2020', 'released from quarantine') THEN 'Recovered'
            WHEN outcome IN ('stable', 'stable condition') THEN 'Stable'
            ELSE outcome END AS outcome_group,
       (outcome_group = 'Deceased')::INTEGER AS deceased_binary
FROM case_reports
WHERE outcome <> 'https://example.org/junk'
