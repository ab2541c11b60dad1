SELECT count(*) AS n FROM assignment_history
