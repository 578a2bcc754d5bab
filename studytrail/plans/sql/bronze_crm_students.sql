SELECT * FROM crm_students
