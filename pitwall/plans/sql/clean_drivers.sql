SELECT driverId, forename, surname, driver, nationality, birth_year FROM c_drivers
