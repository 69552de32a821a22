SELECT * FROM answers WHERE actor_id = 'loadprobe.bot@qa-probe.example@lsf'
