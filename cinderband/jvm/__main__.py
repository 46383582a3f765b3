from cinderband.jvm.build import build_jar

build_jar()
