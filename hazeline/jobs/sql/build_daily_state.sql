SELECT * EXCLUDE (in_study) FROM state WHERE in_study AND city IN (SELECT city FROM stations)
