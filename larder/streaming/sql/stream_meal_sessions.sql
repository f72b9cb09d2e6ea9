-- uses: meal_sessions
SELECT * FROM meal_sessions
