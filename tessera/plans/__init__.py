"""Jobs over the input tables, one module per subject: weather stations,
unemployment, elections, wages, the health survey, the tweet corpus, the
quiz answer log and the table listing."""
