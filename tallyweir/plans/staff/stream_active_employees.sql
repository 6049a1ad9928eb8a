SELECT * FROM active_employees
