"""The retail model: silver tables, gold measures, reports, quality checks, jobs and their reference SQL."""
