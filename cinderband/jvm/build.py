"""Compiles the Java sources against the installed Spark. Requires JDK 17 or later."""

import hashlib
import subprocess
import tempfile
import zipfile
from pathlib import Path

import pyspark

JAR = Path(__file__).with_name("cinderband-geometry.jar")
SOURCES = sorted(Path(__file__).with_name("src").glob("*.java"))
DIGEST_ENTRY = "META-INF/sources.sha256"


def source_digest() -> str:
    """Return the SHA-256 digest of the sources, which is stored in the jar to detect staleness."""
    return hashlib.sha256(
        b"".join(source.read_bytes() for source in SOURCES)
    ).hexdigest()


def build_jar() -> None:
    """Compile the sources and write the jar, omitting timestamps so the build is reproducible."""
    spark_jars = Path(pyspark.__file__).with_name("jars") / "*"
    with tempfile.TemporaryDirectory() as classes_dir:
        options = [
            "--release",
            "17",
            "-proc:none",
            "-cp",
            spark_jars,
            "-d",
            classes_dir,
        ]
        subprocess.run(["javac", *options, *SOURCES], check=True)
        with zipfile.ZipFile(JAR, "w") as jar:
            jar.writestr(zipfile.ZipInfo(DIGEST_ENTRY), source_digest())
            for class_file in sorted(Path(classes_dir).rglob("*.class")):
                entry = zipfile.ZipInfo(class_file.relative_to(classes_dir).as_posix())
                jar.writestr(entry, class_file.read_bytes(), zipfile.ZIP_DEFLATED)
