SELECT * EXCLUDE (uid, received_on) FROM ${failed_lookups}
