SELECT actor_id FROM cohort
